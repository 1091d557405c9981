"""Column expressions. Nothing here reads data, shuffles or leaves the JVM."""
