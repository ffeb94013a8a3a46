"""Jobs that ingest readings and build, publish and maintain the hourly table."""
