"""Column expressions shared by the operators: log format, calendar periods, colours."""
