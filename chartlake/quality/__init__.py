"""Data quality audits and profiling to find issues in a layer before loading it into the next."""
