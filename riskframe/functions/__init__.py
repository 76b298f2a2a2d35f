"""Column expressions shared by the operators, and the phi-K inversion."""
