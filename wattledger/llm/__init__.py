"""Text and embedding preprocessing for LLM training. See this package's `README.md`."""
