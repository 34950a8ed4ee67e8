"""Reports, loads and models over a marketplace's orders, order items and products."""
