"""Data sources and storage: tables, files, feeds, hosts and stores."""
