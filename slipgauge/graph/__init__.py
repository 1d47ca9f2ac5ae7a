"""Task dependency graph analysis: scheduling, cycles, components and blocker reachability."""
