from labmeter.cli import main

raise SystemExit(main())
