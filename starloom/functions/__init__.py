"""Column expressions used by the table builders; see ``starloom.functions.columns``."""
