"""The catalog layer: binds the generic operators to the film and TV catalog schema."""
