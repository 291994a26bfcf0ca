"""Reading and writing the shop tables."""
