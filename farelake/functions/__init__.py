"""Column expressions that use only Spark built-ins, so they run within whole-stage codegen."""
