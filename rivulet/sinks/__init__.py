"""Writers: console, text, CSV, user callbacks, topics and databases."""
