"""Column expressions for cleaning and formatting ERP values. All of them run in the JVM, without Python UDFs."""
