"""Entity resolution for agencies and parents across renames, new codes, mergers and typos."""
