"""Operators that turn crawled text into training data, each a Spark job over whole tables."""
