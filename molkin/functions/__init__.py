"""Column expressions: JSON text, numbers, bit fingerprints, SMILES and molfiles."""
