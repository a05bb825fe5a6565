"""Column expressions: stage record texts, file names and types, storage
URIs, rigid transforms and affines, strict JSON line parsing."""
