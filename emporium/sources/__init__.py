"""Reading the raw inputs and reading/writing the warehouse layers."""
