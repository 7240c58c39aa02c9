"""Column expressions used across jobs; all run inside whole-stage codegen."""
