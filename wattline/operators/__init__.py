"""DataFrame-to-DataFrame operators over whole fleets of meters."""
