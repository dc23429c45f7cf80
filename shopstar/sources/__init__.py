"""Raw tables, CSV reading, and stored tables, views and documents."""
