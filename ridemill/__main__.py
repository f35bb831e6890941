from ridemill.cli import main

raise SystemExit(main())
