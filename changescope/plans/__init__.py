"""DataFrame transformations for the repository warehouse, from raw payloads to marts, digests and checks."""
