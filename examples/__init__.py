"""Examples of extending the library from outside."""
