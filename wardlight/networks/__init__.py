"""Graph analytics on admissions: patient record linkage, hospital networks and doctor communities."""
