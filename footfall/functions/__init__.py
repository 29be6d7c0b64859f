"""Column expressions shared by the operators. They use only Spark built-ins, with no UDFs."""
