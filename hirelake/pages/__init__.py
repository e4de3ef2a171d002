"""Parse stored web pages into arrays of elements and compile selectors into Spark expressions."""
