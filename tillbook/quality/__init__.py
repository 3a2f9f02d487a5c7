"""Data quality: the PASS/FAIL validation suite, primary key checks, quarantine and profiling of cleaning results."""
