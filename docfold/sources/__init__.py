"""Reading and writing tables, stage snapshots, JDBC and the document sink."""
