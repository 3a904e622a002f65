"""Command-line interface. Each command is a plain function whose parameters become its options."""
