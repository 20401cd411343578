"""Generic DataFrame operators, parameterized by column name, with no journal-specific logic."""
