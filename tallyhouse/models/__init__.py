"""Record linkage and machine learning jobs for problems that fixed rules cannot solve."""
