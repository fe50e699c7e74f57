"""Reports on the traffic at bus stops."""
