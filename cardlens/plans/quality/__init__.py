"""Quality checks that detect data the loads and reports would silently drop or duplicate."""
