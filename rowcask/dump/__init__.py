"""Write, read and verify SQL dumps of tables."""
