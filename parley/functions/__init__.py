"""Column expressions shared by the operators (text, time, message fields, ordering)."""
