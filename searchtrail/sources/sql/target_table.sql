FROM requested
