"""Column expressions for text, codes, keys, dates and money. All of them run inside the JVM."""
