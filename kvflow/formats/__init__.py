"""Binary formats that Spark has no built-in reader for, used inside scan and write tasks."""
