"""Sources and sinks: landing archives, the text lake, JDBC and CSV."""
