"""Generic DataFrame operators, parameterized by column name and free of corridor-specific logic."""
