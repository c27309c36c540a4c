"""Job entry points that take paths and topics, run a single job and write its outputs."""
