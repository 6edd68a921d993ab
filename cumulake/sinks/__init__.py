"""Writers: CSV and Parquet outputs, the partitioned lake and landed report files."""
