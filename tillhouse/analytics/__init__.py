"""Reports on sales, customers and online behaviour."""
