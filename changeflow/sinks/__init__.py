"""Writers: versioned keyed tables, search documents, topics, CSV, console, JDBC."""
