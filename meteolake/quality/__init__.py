"""Data quality checks for raw files, feed deliveries, stored readings and sensors."""
