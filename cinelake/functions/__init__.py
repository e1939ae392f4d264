"""Column expressions for parsing crawled text, JSON, HTML and timezone-naive timestamps."""
