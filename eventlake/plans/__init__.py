"""Jobs that read, write and publish the layers."""
