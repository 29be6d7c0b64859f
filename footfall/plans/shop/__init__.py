"""Reports on categories, products and searches."""
