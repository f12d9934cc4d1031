"""Generic DataFrame operators, parameterized by column name for reuse across datasets."""
