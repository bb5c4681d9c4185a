"""Column expressions shared by the operators: exact money, decimal text and hashes."""
