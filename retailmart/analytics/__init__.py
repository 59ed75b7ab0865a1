"""Reports on sales, targets, stock, customers and exchange rates."""
