"""Column expressions for parsing raw cells and for calculations shared across operators."""
