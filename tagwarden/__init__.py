"""XSS screening of tables and streams of untrusted text, as PySpark jobs."""
