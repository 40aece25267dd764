"""Jobs that read a folder of snapshot tables and return (or write) results."""
