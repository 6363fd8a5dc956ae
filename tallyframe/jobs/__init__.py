"""End-to-end batch jobs. Each takes input rows and an output folder, and publishes one release."""
