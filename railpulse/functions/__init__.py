"""Column expressions shared by the reports. All use Spark built-ins, with no Python UDFs."""
