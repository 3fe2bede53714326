"""Reading and writing tables: declared-schema readers, writers, range generators, named stores."""
