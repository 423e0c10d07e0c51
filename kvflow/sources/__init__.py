"""Sources and sinks: key/value files, table formats, whole files and directory listings."""
