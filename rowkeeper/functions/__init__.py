"""Column functions: the calculator's parsing, folds and encodings."""
