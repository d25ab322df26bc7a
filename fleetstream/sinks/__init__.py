"""Writers: the keyed event store, side outputs and a relational target."""
