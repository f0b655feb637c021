"""Pure, row-level column expressions that work with any DataFrame."""
