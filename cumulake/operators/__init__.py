"""DataFrame-to-DataFrame operators: conformance, series arithmetic and data checks."""
