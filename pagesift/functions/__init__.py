"""The page tokenizer and selectors, and shared column expressions."""
