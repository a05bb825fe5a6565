"""DataFrame-to-DataFrame operators grouped by domain: stage records,
storage catalog, poses, meshes, volumes, graph components and labels."""
