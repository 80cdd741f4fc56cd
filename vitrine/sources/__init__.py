"""Reading and writing: raw exports, CSV, landed files, lake and warehouse tables."""
