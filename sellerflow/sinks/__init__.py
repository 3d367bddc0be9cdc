"""Writers for per-seller files, versioned catalog snapshots and job state."""

__all__ = [
    
    
]
