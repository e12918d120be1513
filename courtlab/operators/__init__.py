"""Generic DataFrame operators, parameterized by column name, with no basketball-specific logic."""
